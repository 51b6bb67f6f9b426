"""Report settings the dashboard jobs run with unless told otherwise."""

import datetime as dt

# Reporting day of the category tracker: the recent period is the two latest
# change dates on or before it.
REPORT_DAY = dt.date(2024, 3, 30)
RECENT_DATES = 2
# Category shown on the tracker page (matched exactly) and the user's choice
# on the KPI cards (matched ignoring case).
TRACKED_CATEGORY = "wireless earbuds"
CHOSEN_CATEGORY = "Wireless Earbuds"
# Forecast page: moving-average window, forecast horizon and items per category.
SMA_WINDOW = 5
HORIZON = 5
TOP_ITEMS = 5
# Pages requested per keyword by the crawler.
PAGES_PER_KEYWORD = 50
