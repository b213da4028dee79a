"""Default parameters of the report and job entry points.

Every entry point takes ``(spark, data_dir)`` and runs for these values
unless the caller passes others: the business date a single-date report
describes, the run time that stamps logs, and the catalog upload that the
refresh reports apply.
"""

from __future__ import annotations

from datetime import datetime, timezone

REPORT_DATE = "20240315"
RUN_TIME = datetime(2024, 3, 17, 16, 30, tzinfo=timezone.utc)
UPLOAD_TIME = datetime(2024, 3, 11, 9, 55, tzinfo=timezone.utc)

# Buckets of the storage log: landed feed files and uploaded group files.
LANDING_BUCKET = "seg-landing-bkt"
GROUP_BUCKET = "seg-group-bkt"
