"""Column-level helpers shared by the operators (JSON, time, money, text)."""
