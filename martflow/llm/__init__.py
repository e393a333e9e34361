"""Preparation of text and vectors for model training: each module holds one operator."""
