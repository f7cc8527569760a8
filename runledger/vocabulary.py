"""Shared constants for job-run monitoring."""

# Event bus identifiers for job state changes, and the file name prefix that report consumers expect.
EVENT_SOURCE = "aws.glue"
EVENT_DETAIL_TYPE = "Glue Job State Change"
REPORT_FILE_PREFIX = "glue_job_report_"

# Run states are free text and matched exactly. Active states are listed in lifecycle order.
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
ACTIVE_STATES = ("STARTING", "WAITING", RUNNING, "STOPPING")
TERMINAL_STATES = (SUCCEEDED, FAILED, "STOPPED", "TIMEOUT", "ERROR")

# The report is due daily at 07:00 UTC, covers seven days and highlights five jobs.
REPORT_HOUR = 7
WINDOW_DAYS = 7
TOP_JOBS = 5
