"""Date keys and date dimension attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday first.
DAY_NAMES = {
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
    "ru": "Понедельник Вторник Среда Четверг Пятница Суббота Воскресенье",
}

# Month names in the form used after a day number (genitive case in Russian).
MONTH_NAMES = {
    "en": "January February March April May June July August September October November December",
    "ru": "Января Февраля Марта Апреля Мая Июня Июля Августа Сентября Октября Ноября Декабря",
}

# Month abbreviations and quarter names are in English for every locale.
MONTH_ABBREVIATIONS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
QUARTER_NAMES = "First Second Third Fourth"

DEFAULT_LOCALE = "ru"


def date_key(column: str) -> Column:
    """Convert a date or timestamp to an integer yyyymmdd key."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def date_of_key(column: str) -> Column:
    """Convert a yyyymmdd key to a date."""
    return F.expr(
        f"make_date({column} div 10000, {column} div 100 % 100, {column} % 100)"
    )


def truncate_to_month(column: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(column.cast("date"), "month")


def explode_periods(day: str, *grains: str) -> Column:
    """Explode the date column ``day`` into one (``grain``, ``period_label``) row per grain."""
    labels = {
        "day": f"string({day})",
        "week": f"format_string('%04d-W%02d', extract(YEAROFWEEK FROM {day}), weekofyear({day}))",
        "month": f"format_string('%04d-%02d', year({day}), month({day}))",
        "quarter": f"format_string('%04d-Q%d', year({day}), quarter({day}))",
        "year": f"format_string('%04d', year({day}))",
        "all": "'all'",
    }
    stack_args = ", ".join(f"'{grain}', {labels[grain]}" for grain in grains)
    return F.expr(f"stack({len(grains)}, {stack_args}) AS (grain, period_label)")


def format_day_title() -> Column:
    """Format a calendar row as a report label, such as '1 Сентября 2022'."""
    return F.concat_ws(" ", "day_of_month", "month_name", "year_actual")


def build_date_attributes(day: str, locale: str = DEFAULT_LOCALE) -> dict[str, Column]:
    """Return all date dimension attributes for the date column ``day``, keyed by name.

    Weeks follow ISO 8601 and start on Monday, except ``week_of_month``, whose first week is
    always days 1 to 7.
    """
    if locale not in MONTH_NAMES:
        raise ValueError(
            f"unknown locale {locale!r}; choose from {sorted(MONTH_NAMES)}"
        )
    year = f"year({day})"
    quarter = f"quarter({day})"
    month = f"month({day})"
    day_num = f"day({day})"
    weekday = f"weekday({day}) + 1"
    week = f"weekofyear({day})"
    quarter_start = f"trunc({day}, 'quarter')"
    ordinal_suffix = (
        f"CASE WHEN {day_num} IN (1, 21, 31) THEN 'st' WHEN {day_num} IN (2, 22) THEN 'nd' "
        f"WHEN {day_num} IN (3, 23) THEN 'rd' ELSE 'th' END"
    )
    expressions = {
        "date_actual": day,
        "epoch": f"unix_date({day}) * 86400L",
        "day_suffix": f"concat({day_num}, {ordinal_suffix})",
        "day_name": _nth_word(DAY_NAMES[locale], weekday),
        "day_of_week": weekday,
        "day_of_month": day_num,
        "day_of_quarter": f"datediff({day}, {quarter_start}) + 1",
        "day_of_year": f"dayofyear({day})",
        "week_of_month": f"int(({day_num} + 6) div 7)",
        "week_of_year": week,
        "week_of_year_iso": (
            f"format_string('%d-W%02d-%d', extract(YEAROFWEEK FROM {day}), {week}, {weekday})"
        ),
        "month_actual": month,
        "month_name": _nth_word(MONTH_NAMES[locale], month),
        "month_name_abbreviated": _nth_word(MONTH_ABBREVIATIONS, month),
        "quarter_actual": quarter,
        "quarter_name": _nth_word(QUARTER_NAMES, quarter),
        "year_actual": year,
        "first_day_of_week": f"trunc({day}, 'week')",
        "last_day_of_week": f"date_add(trunc({day}, 'week'), 6)",
        "first_day_of_month": f"trunc({day}, 'month')",
        "last_day_of_month": f"last_day({day})",
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": f"last_day(add_months({quarter_start}, 2))",
        "first_day_of_year": f"trunc({day}, 'year')",
        "last_day_of_year": f"make_date({year}, 12, 31)",
        "mmyyyy": f"format_string('%02d%04d', {month}, {year})",
        "mmddyyyy": f"format_string('%02d%02d%04d', {month}, {day_num}, {year})",
        "weekend_indr": f"{weekday} >= 6",
    }
    return {"date_dim_pk": date_key(day)} | {
        name: F.expr(sql) for name, sql in expressions.items()
    }


def _nth_word(words: str, position: str) -> str:
    return f"element_at(split('{words}', ' '), {position})"
