"""Readers for the job inputs: parquet tables, landed text lines, JDBC snapshots, synthetic rows."""

from scorewright.sources.tables import (CHANGE_LOG_SCHEMA, LABELLED_BLOCKS_SCHEMA, PLAYER_DB_SCHEMA,
                                        ROSTER_SCHEMA, SCORE_EVENTS_SCHEMA, TOKEN_FEEDS_SCHEMA,
                                        read_table)

__all__ = ["CHANGE_LOG_SCHEMA", "LABELLED_BLOCKS_SCHEMA", "PLAYER_DB_SCHEMA", "ROSTER_SCHEMA",
           "SCORE_EVENTS_SCHEMA", "TOKEN_FEEDS_SCHEMA", "read_table"]
