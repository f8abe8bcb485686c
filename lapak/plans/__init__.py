"""Jobs over whole tables: request-log parsing, per-request answers, replays."""
