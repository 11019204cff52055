"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Only built-in functions are used. The number of steps grows with the logarithm of a component's
size, however long its chains are, and no step gathers the neighbours of a node in one place.
"""

from contextlib import ExitStack
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from quotelake.llm.frames import freeing_shuffles, checkpoint_and_cleanup
from quotelake.workspace import passing_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Each ``node`` with the smallest node that it can reach, as ``root``.

    ``edges`` has two columns of one ordered type. Direction, repeats, loops and edges with a null
    end do not matter. Roots themselves are not listed.
    """
    ends = edges.toDF("one", "other").filter(col("one") != col("other"))
    links = ends.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()
    # Tables, not checkpoints: those inherit a size estimate that each join would square.
    with ExitStack() as tables, freeing_shuffles(edges.sparkSession):
        for step in cycle([_large_star, _small_star]):
            with tables.pop_all():
                links = tables.enter_context(passing_table(links))
            if step is _large_star and _is_star_forest(links):
                return checkpoint_and_cleanup(links)
            links = step(links)


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at its smallest neighbour."""
    moved = links.join(_get_min_neighbours(links), col("root") == col("centre"), "left")
    return moved.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    joined = links.join(_get_min_neighbours(links), col("node") == col("centre"))
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``centre`` that has a smaller one.

    The key comes out of an aggregate so that a join shuffles it anew. Adaptive execution splits a
    hub only if both sides of the join are plain shuffles.
    """
    grouped = links.groupBy("node")
    return grouped.agg(
        F.max("node").alias("centre"), F.min("root").alias("smallest")
    ).drop("node")


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that points somewhere has no other link."""
    ends = links.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = ends.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return not degrees.filter((col("points") == 1) & (col("links") > 1)).count()
