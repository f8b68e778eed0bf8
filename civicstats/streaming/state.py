"""Stateful streaming operators that keep per-key state in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def keep_latest_versions(
    stream: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Emit the highest-version row per key in each micro-batch, unless an equal or higher version was already seen.

    The state is one version number per key. A batch looks up only its own keys, and the state is checkpointed with
    the stream, so a batch replayed after a restart emits the same rows. Keep the rows narrow: they are shuffled.
    """

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_row = max(
            (pdf.iloc[[pdf[version_col].argmax()]] for pdf in pdfs),
            key=lambda row: row[version_col].item(),
        )
        if not state.exists or latest_row[version_col].item() > state.get[0]:
            state.update((latest_row[version_col].item(),))
            yield latest_row

    grouped = stream.groupBy(*key_cols)
    return grouped.applyInPandasWithState(
        update_state,
        stream.schema,
        "version long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
