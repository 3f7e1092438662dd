"""Column expressions shared by the warehouse jobs."""

from dimloom.functions.dates import as_date, date_key, day_folder, year_of_key
from dimloom.functions.paths import (
    CHANGES_FOLDER_MARKER,
    LINES_FOLDER_MARKER,
    ORDERS_FOLDER_MARKER,
    folder_date,
    folder_text,
    glob_regex,
    path_segment,
)

__all__ = [
    "CHANGES_FOLDER_MARKER",
    "LINES_FOLDER_MARKER",
    "ORDERS_FOLDER_MARKER",
    "as_date",
    "date_key",
    "day_folder",
    "folder_date",
    "folder_text",
    "glob_regex",
    "path_segment",
    "year_of_key",
]
