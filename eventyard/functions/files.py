"""Rules carried by delivered file names.

A file is named ``<yyyy-MM-dd>_<anything>.json``; the text before the first
underscore is the batch day it was sent for. Redeliveries end in
``-resend.json``. When several files hold the same event, the later one in
*delivery order* wins: resends after first deliveries, then by file name,
then by position inside the file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RESEND_SUFFIX = "-resend.json"

DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def batch_day(file_name: Column) -> Column:
    """Text before the first ``_`` (the whole name when there is none)."""
    return F.substring_index(file_name, "_", 1)


def is_resend(file_name: Column) -> Column:
    return file_name.endswith(RESEND_SUFFIX)


def valid_day_text(text: Column) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    return F.coalesce(
        text.rlike(DAY_TEXT_PATTERN) & text.try_cast("date").isNotNull(), F.lit(False)
    )


def delivery_order(file_name: Column, pos: Column) -> Column:
    """Sort key of delivery order; larger is later."""
    return F.struct(
        is_resend(file_name).alias("resend"), file_name.alias("file"), pos.alias("pos")
    )
