"""Column functions: parsing, slugs and tag ids, tag lists and calendar attributes."""

from rentlake.functions.dates import calendar_columns, date_key, day_of_week_num, is_weekday, is_weekend, month_year, quarter_year
from rentlake.functions.tags import explode_tags, tag_list

__all__ = [
    "calendar_columns",
    "date_key",
    "day_of_week_num",
    "explode_tags",
    "is_weekday",
    "is_weekend",
    "month_year",
    "quarter_year",
    "tag_list",
]
