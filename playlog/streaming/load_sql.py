"""DuckDB SQL equivalent of the streaming load into the play table."""

from playlog.operators.shared_sql import LOADABLE, PLAY_FIELDS

LOAD_TOPIC_TO_TABLE = (
    f"WITH {LOADABLE} SELECT id, {PLAY_FIELDS} FROM loadable WHERE too_long = ''"
)
