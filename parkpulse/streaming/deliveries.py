"""Exactly-once reading of a log that may deliver a record again at any time.

A record's place in the log (topic, partition, offset) names it.  The stream's state
keeps one bit for each offset seen, packed into one compressed value for every
``BLOCK`` offsets of a log partition: a few bytes where no offset is missing, and at
most eight kilobytes.  So a redelivery counts once however late it comes, a log
partition may lag behind the others by any time, and a busy partition is spread over
several tasks.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import TimestampType

BLOCK = 1 << 16

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows whose offset in this block is new, and the offsets' bits in ``state``."""
    seen = np.zeros(BLOCK, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
    for rows in batches:
        place = rows["offset"].to_numpy() % BLOCK
        new = ~seen[place] & ~rows["offset"].duplicated().to_numpy()
        seen[place] = True
        yield rows[new].drop(columns="_read_at")
    state.update((zlib.compress(np.packbits(seen).tobytes(), 1),))


def first_deliveries(records: DataFrame, tick_while_idle: bool = False) -> DataFrame:
    """The records of a stream without those that were delivered before.

    ``tick_while_idle`` makes every trigger run a micro-batch, with or without new records, so that
    a sink can publish its figures again.  Such a stream runs until it is stopped.
    """
    times = [f.name for f in records.schema if isinstance(f.dataType, TimestampType)]
    plain = records.withColumns({c: F.unix_micros(c) for c in times} | {"_block": F.floor(F.col("offset") / BLOCK)})
    # No state ever times out.  Waiting for processing time makes idle triggers run; waiting for a time
    # that only reading moves does not.  Both lay the state out alike, so a restart may change its trigger.
    timeout = GroupStateTimeout.ProcessingTimeTimeout if tick_while_idle else GroupStateTimeout.EventTimeTimeout
    read = plain.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", "0 seconds")
    fresh = read.groupBy("topic", "partition", "_block").applyInPandasWithState(
        _unseen, plain.schema, "seen binary", "append", timeout)
    return fresh.drop("_block").withColumns({c: F.timestamp_micros(c) for c in times})
