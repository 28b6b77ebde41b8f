"""Process interdependent requests sequentially, in one ordered pass per connected component.

Whether a rekey succeeds depends on which rows hold its two ids, and therefore on every earlier
request for those ids. No fixed number of joins can resolve such dependency chains. However,
requests that share no id, directly or transitively, are independent. The ids are therefore grouped
into connected components, and each component's requests are streamed in order through one task,
which keeps only that component's ids in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from retailflow.operators.tasks import map_rows


def process_groups_in_order(
    events: DataFrame,
    process_group: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Call `process_group` once per `group_id`, passing the other columns as tuples in `seq` order.

    Rows with a null `seq` come first; they carry the initial state from the stored tables.
    """

    def process_partition(rows):
        for _, group in groupby(rows, itemgetter(0)):
            yield from process_group(row[1:] for row in group)

    partitioned_df = events.selectExpr("group_id", "* EXCEPT (group_id)").repartition(
        "group_id"
    )
    return map_rows(
        partitioned_df.sortWithinPartitions("group_id", "seq"),
        process_partition,
        output_schema,
    )
