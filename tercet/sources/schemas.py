"""DDL schemas for all inputs. Types are never inferred from the data."""

METER_READINGS = (
    "reading_no bigint, house_id bigint, household_id bigint, epoch_seconds bigint, "
    "load_value double"
)
METER_LINES = "file_name string, line_no bigint, line_text string"
METER_MESSAGES = "message_id bigint, arrived_at timestamp_ntz, payload string"
METER_PARTIALS = "dt_hr_hh string, load_sum string, load_count string"
# Column order matches the hourly CSV files, where the last two fields are optional.
METER_HOURS = (
    "house_id bigint, household_id bigint, dt date, hr int, load_value double, "
    "row_no bigint, delivery int"
)

WEB_PAGES = "webpage_id bigint, html string"
PAGE_TAGS = "webpage_id bigint, site string, url string, tag string"
PAGE_REQUESTS = "webpage_id bigint, site string, url string"

REPORT_FILES = "file_name string, json_text string"
# An annotated report, with the field names used in the source JSON.
REPORT_DOCUMENT = (
    "sentences array<struct<id string, tokens array<struct<"
    "`begin` bigint, `end` bigint, id string, text string, whiteSpace boolean>>>>, "
    "mentions array<struct<`begin` bigint, `end` bigint, type string>>"
)
# The same two arrays, with the field names used in the typed report table.
SENTENCES = (
    "array<struct<id string, tokens array<struct<"
    "begin_pos bigint, end_pos bigint, id string, text string, white_space boolean>>>>"
)
MENTIONS = "array<struct<begin_pos bigint, end_pos bigint, mention_type string>>"
CASE_REPORTS = f"file_name string, sentences {SENTENCES}, mentions {MENTIONS}"
TOKEN_CORPUS = (
    "token_id bigint, sentence_id bigint, word string, pos_tag string, tag string"
)

TABLES = {
    "meter_readings": METER_READINGS,
    "meter_lines": METER_LINES,
    "meter_messages": METER_MESSAGES,
    "meter_partials": METER_PARTIALS,
    "meter_hours": METER_HOURS,
    "web_pages": WEB_PAGES,
    "page_tags": PAGE_TAGS,
    "page_requests": PAGE_REQUESTS,
    "report_files": REPORT_FILES,
    "case_reports": CASE_REPORTS,
    "token_corpus": TOKEN_CORPUS,
}
