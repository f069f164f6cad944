"""Per-row status values. A corrupt file or bad response sets the row's status instead of raising."""

OK = "ok"
UNRECOGNIZED = "unrecognized"
INVALID_INPUT = "invalid_input"
BACKEND_ERROR = "backend_error"
NO_MODEL = "no_model"

# The only HTTP status that counts as success.
HTTP_OK = 200
