"""Process staged extracts produced by an upstream job or system."""

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr

from ordermart.operators.filters import filter_to_window
from ordermart.operators.parsing import parse_events_with_valid_date
from ordermart.operators.summary import add_run_metadata, summarise_orders
from ordermart.schema import ARRIVAL_ORDER, SUMMARY_KEY
from ordermart.sinks.lock import exclusive
from ordermart.sinks.marts import Mart, checked
from ordermart.sources.staged_csv import sound_records, unsound_records
from ordermart.window import DEFAULT_LOOKBACK_DAYS, Day, RunWindow
from ordermart.workspace import cached, create_local_dataframe

logger = logging.getLogger(__name__)

# Unlike the log, an extract may contain duplicate event ids, so file name and line number break any remaining ties.
RECORD_ORDER = (*ARRIVAL_ORDER, "file_name", "line_no")


def process_extract(
    records: DataFrame,
    marts: Sequence[Mart],
    rejects_folder: str,
    process_date: Day,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    processed_at: datetime | None = None,
) -> int:
    """Summarise one extract's window, overwrite it in every mart, and return the number of rejected records.

    ``records`` comes from ``read_extract`` or ``parse_records``. No arrival cutoff is applied; that is the
    producer's responsibility. Invalid records are written to ``<rejects_folder>/process_date=<date>``.
    """
    window = RunWindow.ending(process_date, lookback_days)
    rejects_path = f"{rejects_folder}/process_date={window.process_date}"
    observation = Observation()
    with exclusive(*(mart.lock for mart in marts)), cached(records):
        events = filter_to_window(
            parse_events_with_valid_date(sound_records(records)), window
        )
        summary = add_run_metadata(
            summarise_orders(events, RECORD_ORDER), window.process_date, processed_at
        )
        with checked(summary, window.days) as replacement:
            invalid_records = unsound_records(records).observe(
                observation, expr("count(*) AS records")
            )
            invalid_records.write.parquet(rejects_path, mode="overwrite")
            for mart in marts:
                mart.apply(replacement)
    rejected_count = observation.get["records"]
    logger.info("set %d unsound record(s) aside in %s", rejected_count, rejects_path)
    return rejected_count


def summarise_extracts(
    records: DataFrame,
    process_dates: Collection[date],
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> tuple[DataFrame, list[date]]:
    """Summarise extracts in one pass as if processed in date order; return the mart rows and the days to overwrite.

    Each day comes from the latest extract that covers it. Each record carries the ``process_date`` of its extract.
    ``process_dates`` also includes empty extracts, which clear their window.
    """
    process_date_by_day = {
        day: run_date
        for run_date in sorted(process_dates)
        for day in RunWindow.ending(run_date, lookback_days).days
    }
    # Small enough to broadcast: one row per calendar day.
    latest_extracts = create_local_dataframe(
        records.sparkSession,
        list(process_date_by_day.items()),
        "business_date date, process_date date",
    )
    events = parse_events_with_valid_date(sound_records(records)).join(
        broadcast(latest_extracts), latest_extracts.columns, "left_semi"
    )
    summary = summarise_orders(
        events, RECORD_ORDER, keys=(*SUMMARY_KEY, "process_date")
    )
    return add_run_metadata(summary, col("process_date")), list(process_date_by_day)
