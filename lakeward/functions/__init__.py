"""Column expressions used throughout the lake jobs.  All run inside the JVM."""

from lakeward.functions.columns import (assign_file_id, checksum_prefix, content_sha256,
                                        content_size, display_name, internal_url,
                                        is_valid_checksum, json_string, list_to_json_array,
                                        log_message, run_stamp, split_type_list,
                                        xml_escape)

__all__ = ["assign_file_id", "checksum_prefix", "content_sha256", "content_size",
           "display_name", "internal_url", "is_valid_checksum", "json_string",
           "log_message", "run_stamp", "split_type_list", "xml_escape"]
