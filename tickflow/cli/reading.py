"""Commands that print or save query results."""

from pyspark.sql import DataFrame

from tickflow.cli.options import CommandGroup, Invocation
from tickflow.operators import reads
from tickflow.plans.index import get_named_queries
from tickflow.settings import SettingError
from tickflow.tables.market import TRADE_COLUMNS
from tickflow.workspace import write_and_reload

commands = CommandGroup()


@commands.add()
def queries(_job: Invocation) -> None:
    """List the built-in queries."""
    for name, query_fn in sorted(get_named_queries().items()):
        print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")


@commands.add("name data", "output show")
def query(job: Invocation) -> None:
    """Run a built-in query against a dataset directory."""
    if job.name not in get_named_queries():
        raise SettingError(
            f"there is no query {job.name!r}; the command 'queries' lists them"
        )
    _write_or_show(job, get_named_queries()[job.name](job.spark, job.data))


@commands.add("tables", "namespace count output show")
def latest(job: Invocation) -> None:
    """Read the latest trades for each symbol from the trades table."""
    _write_or_show(
        job,
        reads.get_latest_trades(job.market.trades.read(job.spark), job.count).orderBy(
            "symbol", "recency"
        ),
    )


@commands.add("tables symbol since until", "namespace output show")
def history(job: Invocation) -> None:
    """Read one symbol's trades in a time range from the trades table, newest first."""
    trades_df = job.market.trades.read_between(job.spark, job.since, job.until)
    _write_or_show(
        job,
        reads.get_trades_in_range(trades_df, job.symbol, job.since, job.until).orderBy(
            "recency"
        ),
    )


@commands.add("tables uuid", "namespace output show")
def trade(job: Invocation) -> None:
    """Look up a trade by UUID in the trades table."""
    _write_or_show(
        job,
        job.market.trades.find(job.spark, "uuid", job.uuid.lower()).select(
            *TRADE_COLUMNS
        ),
    )


@commands.add("tables output", "namespace")
def export(job: Invocation) -> None:
    """Export the trades table as plain Parquet, with one row per key, for use in a dataset."""
    _write_or_show(job, job.market.trades.read(job.spark).select(*TRADE_COLUMNS))


def _write_or_show(job: Invocation, result_df: DataFrame) -> None:
    if job.output:
        write_and_reload(result_df, job.output)
    else:
        result_df.show(job.show, truncate=False)
