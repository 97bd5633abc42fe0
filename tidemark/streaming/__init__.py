"""Structured Streaming versions of thinning and rollups.

Samples arrive as files; late rows (up to days) revise minutes and bins that
were already output.

- Rollups keep the minutes of each series and day in Spark's state store
  (:func:`~tidemark.streaming.bin_state.stateful_bin_means`): a micro-batch
  touches only the state of the days its rows fall in and emits the bins it
  changed, which are appended to a log of bins and, optionally, upserted by key
  into the published rollup.
- Thinned rows themselves (the full rows, not aggregates) are appended per
  micro-batch, thinned within the batch, to a log
  (:class:`~tidemark.streaming.state.ThinnedLog`) that readers thin once more.

Progress lives in the stream checkpoint; a replayed batch overwrites its own
output (log folder, or rows by key), so a restart after a failure neither
loses nor repeats rows.

:func:`tidemark.streaming.watermark.watermarked_rollup` is the other design:
emit each bin once when the watermark passes its end, dropping rows that come
later.
"""

from tidemark.streaming.bin_state import stateful_bin_means
from tidemark.streaming.sources import measurement_stream
from tidemark.streaming.state import BinSink, ThinnedLog, ThinningSink
from tidemark.streaming.watermark import watermarked_rollup

__all__ = [
    "BinSink",
    "ThinnedLog",
    "ThinningSink",
    "stateful_bin_means",
    "measurement_stream",
    "watermarked_rollup",
]
