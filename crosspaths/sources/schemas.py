"""Explicit input schemas; schema inference is never used."""

RAW_LOG = "station_id string, ts string, kind string, person_id string"
EVENTS = "station_id string, ts bigint, kind int, person_id string"
ID_LIST = "person_id string"
LOG_LINES = "file_name string, line_no bigint, line string"
FEED = f"record_id bigint, batch_no int, sent_at timestamp, {RAW_LOG}"
CASE_REPORTS = "report_id bigint, person_id string, status string, onset_date date, reported_at timestamp"
TEST_RESULTS = "test_id bigint, person_id string, sampled_at timestamp, outcome string"
STATIONS = (
    "station_id string, district string, site_type string, x_m bigint, y_m bigint"
)
STAYS = "station_id string, person_id string, stay_no bigint, enter_ts bigint, exit_ts bigint"
