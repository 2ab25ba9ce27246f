"""Declared schemas, readers for the event logs and reference tables, and the table sinks."""

from feedpulse.sources.readers import (
    read_campaigns,
    read_experiments,
    read_feed,
    read_messages,
    read_tsv,
    stream_feed,
    stream_messages,
)
from feedpulse.sources.schemas import (
    CAMPAIGN_SCHEMA,
    DIMENSION_SCHEMA,
    EXPERIMENT_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
)

__all__ = [
    "CAMPAIGN_SCHEMA",
    "DIMENSION_SCHEMA",
    "EXPERIMENT_SCHEMA",
    "FEED_SCHEMA",
    "MESSAGE_SCHEMA",
    "read_campaigns",
    "read_experiments",
    "read_feed",
    "read_messages",
    "read_tsv",
    "stream_feed",
    "stream_messages",
]
