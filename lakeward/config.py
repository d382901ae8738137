"""Lake configuration: labels, base URLs, messages and clocks.

Zone names, key templates, MIME types and source labels of the batch
artifacts come from the ``lake_zones`` table; the values here are the ones
that table does not carry.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Labels the catalog accepts for file_type and for an audit row's status.
FILE_TYPES = ("raw_json", "sprite", "official_artwork", "report_csv", "error_log", "other")
STATUSES = ("success", "failed", "skipped")

# Artifact kinds and the file type each one is stored as.
KIND_FILE_TYPES = {"raw": "raw_json", "badge": "sprite", "report": "report_csv", "api_raw": "raw_json"}

# Audit messages by stored file type (batch path) and the API path's message.
LOG_MESSAGES = {
    "raw_json": "Raw JSON document stored in the raw zone",
    "sprite": "Generated badge stored in the image zone",
    "report_csv": "Run report stored in the report zone",
}
DEFAULT_LOG_MESSAGE = "File stored"
API_LOG_MESSAGE = "Raw API response stored by the workflow"

# Provenance labels written to the audit log by each path, and the API path's
# catalog source label.
BATCH_LOG_SOURCE = "batch-script"
API_SOURCE = "workflow:http-api"

# Column order of a run report.
REPORT_HEADER = ("entity_id", "entity_name", "bucket_name", "object_key", "file_name",
                 "file_type", "size_bytes", "checksum_sha256", "status", "processed_at")

# Fixed metadata values of the three batch artifacts.
RAW_RETENTION_NOTE = "raw immutable object"
BADGE_ASSET_TYPE = "generated_badge"
REPORT_TYPE = "multi_entity_ingestion_summary"

# The "source" field written inside every raw document of the batch path.
RAW_DOCUMENT_SOURCE = "local-api-shape"

# Default registration clock: after every run and late log row of the lake.
# Largest key set (rows of bucket, key and a run id, about 150 bytes each)
# that a job broadcasts after counting it; larger sets are sort-merge joined.
BROADCAST_MAX_KEYS = 200_000
# The same for 64-bit hashes of keys.
BROADCAST_MAX_HASHES = 2_000_000

DEFAULT_NOW = dt.datetime(2026, 7, 3, 0, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class Layout:
    """Everything a job needs to name, route and describe artifacts."""

    api_base: str = "https://api.example.org/v2"
    artwork_base: str = "https://assets.example.org/artwork"
    raw_source: str = RAW_DOCUMENT_SOURCE
    api_source: str = API_SOURCE
    batch_log_source: str = BATCH_LOG_SOURCE
    api_bucket: str = "raw-entities"
    api_file_type: str = "raw_json"
    api_mime_type: str = "application/json"
    log_messages: dict = field(default_factory=lambda: dict(LOG_MESSAGES))
    default_log_message: str = DEFAULT_LOG_MESSAGE
    api_log_message: str = API_LOG_MESSAGE

    def source_url_prefix(self) -> str:
        return self.api_base.rstrip("/") + "/entity/"


DEFAULT_LAYOUT = Layout()
