"""Business constants shared across jobs."""

from datetime import date, timedelta

# Default run date. Jobs never read the system clock, which keeps runs reproducible; the CLI
# passes the actual date.
RUN_DATE = date(2025, 9, 15)

# Start date of the sales load for a club with no stored payments.
FIRST_SALES_DAY = date(2025, 6, 1)

# Visits before this date are excluded from the weekly reports.
FIRST_REPORTED_DAY = date(2024, 8, 1)

# Staff mark test accounts by including one of these words in the surname.
TEST_SURNAME_MARKERS = ("тест", "test")

# Longer stays are treated as missed check-outs.
MAX_STAY_MINUTES = 1000

# Grace period after midnight for the previous day's guests to check out.
CHECK_OUT_GRACE = timedelta(hours=2)

# Maps keywords in a ticket's name to its type. The first match takes precedence.
TICKET_TYPES = {"полный день": "full", "абонемент": "season"}
OTHER_TICKET_TYPE = "hours"

# Till divisions whose name contains the keyword are reported under one canonical name.
DIVISION_ALIASES = {"пептид": "Пептиды"}

# Divisions whose category does not depend on the tenant rules.
CATEGORY_OVERRIDES = {"Бар": "Кафе"}

# Categories that count as tenant revenue even if the club has no rule for them.
TENANT_CATEGORIES = ("Кафе",)

# The percentage of revenue that a club keeps when no revenue share was agreed.
FULL_SHARE_PERCENT = 100

# Placeholder for a missing division, region, payment type, sex or age.
UNKNOWN = "unknown"

# Placeholder for a rolled-up dimension in a subtotal row.
ALL = "*"

# Tenant categories that have their own scorecard columns, keyed by column suffix.
SCORECARD_CATEGORIES = {
    "cafe": "Кафе",
    "massage": "Массаж",
    "shop": "Лавка",
    "photo": "Фотоуголок",
    "salt": "Соляная комната",
    "smoothie": "Смузи-бар",
    "steam": "Банщики",
    "nails": "Маникюр",
    "games": "Игротека",
    "swim": "Школа плав.",
}

# Number of hash buckets for tables that streams upsert by key. Set it before the first run, so
# that each bucket is small enough to rewrite in one micro-batch.
KEY_BUCKETS = 32
