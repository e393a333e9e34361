"""Default report parameters of the dashboard jobs."""

# Reporting month of the dashboards: every date from the first to the last gets a row.
REPORT_SPAN = ("2025-11-01", "2025-11-30")

# Date at which user ages are evaluated when the user dimension is built.
AGE_AS_OF = "2025-12-01"

# First day of the week that the demand forecast is for.
FORECAST_START = "2025-11-24"

# Sale-detail page defaults: day, product keyword and page window.
SALE_DETAIL_DATE = "2025-11-15"
SALE_DETAIL_KEYWORD = "手机 Phone"
SALE_DETAIL_START = 0
SALE_DETAIL_SIZE = 20

# Keyword of the demographic breakdowns of matching sales.
BREAKDOWN_KEYWORD = "phone"

# Search demo: title text, the actor whose name must appear in the cast, page windows.
FILM_TEXT = "Moon river"
FILM_ACTOR_ID = 1
FILM_PAGE_FROM = 20
FILM_PAGE_SIZE = 10
FILM_REQUEST_SIZE = 10

# Time bound of the streaming header-line join, in seconds (inclusive).
JOIN_WITHIN_SECONDS = 20
