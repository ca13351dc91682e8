"""Input schemas. Payloads are JSON strings and ``received_at`` is in epoch seconds."""

EVENTS_SCHEMA = "appliance_id string, event string, ts timestamp, data string"
EVENT_KEY = ("appliance_id", "event", "ts")
# The same key, reordered for faster sorting: timestamps rarely tie, while IDs often share a prefix.
EVENT_KEY_BY_TIME = ("ts", "appliance_id", "event")

ENVELOPES_SCHEMA = "seq bigint, feed_id bigint, appliance_id string, event string, received_at double, data string, error string"
ARCHIVE_LINES_SCHEMA = (
    "line_id bigint, feed_id bigint, file_name string, line_text string"
)
FRAMES_SCHEMA = "frame_id bigint, feed_id bigint, received_at double, frame string"
RESPONSES_SCHEMA = "response_id bigint, feed_id bigint, appliance_id string, request string, received_at double, body string"
APPLIANCE_LISTINGS_SCHEMA = (
    "listing_id bigint, feed_id bigint, received_at double, body string"
)
PROGRAM_LISTINGS_SCHEMA = "answer_id bigint, feed_id bigint, appliance_id string, received_at double, body string"
COLLECTOR_LOG_SCHEMA = (
    "entry_id bigint, feed_id bigint, ts timestamp, action string, status_code bigint"
)
