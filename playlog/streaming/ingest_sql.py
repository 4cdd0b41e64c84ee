"""DuckDB SQL equivalent of the streaming ingest, whose output is identical to a backfill's."""

from playlog.plans.ingest_sql import INGEST_POLLS_TO_TOPIC

INGEST_POLLS_STREAM = INGEST_POLLS_TO_TOPIC
