"""Job settings shared by the bundled jobs.

``AS_OF`` is the reporting instant the bundled jobs use when none is given:
collection windows, trailing report windows and recency are measured from
it. Pass ``as_of`` to any job to run it for another instant.
"""

AS_OF = "2026-07-01T00:00:00+00:00"
COLLECTION_DAYS = 5
ARCHIVE_LAG_DAYS = 0
MIN_CONTENT_LENGTH = 50
REPORT_DAYS = 7
LEXICON_DOC_NAME = "with_empty_category"
# Files per micro-batch of the streaming jobs: a backlog is split into
# bounded micro-batches instead of one that holds everything.
STREAM_FILES_PER_TRIGGER = 1000
# The lexicon whose next version is backtested before it replaces the table.
PROPOSED_LEXICON_NAME = "central_watchlist"
