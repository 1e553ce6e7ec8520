"""Column expressions: keys, UTC dates, seeded hashes and ranking metrics."""

from encore.functions.columns import md5_bucket, track_key_of, utc_date, utc_day_number
from encore.functions.metrics import average_precision, hit_gain, hit_precision, ideal_dcg

__all__ = [
    "average_precision",
    "hit_gain",
    "hit_precision",
    "ideal_dcg",
    "md5_bucket",
    "track_key_of",
    "utc_date",
    "utc_day_number",
]
