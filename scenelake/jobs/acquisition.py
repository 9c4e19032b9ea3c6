"""Acquisition job: read the feed, select new and failed granules, download their files and update the ledger.

Each ingestion day has its own job, and days are applied in order. Consecutive days that together fit in one transfer
chunk are grouped into a wave, which is processed by a single Spark plan. A wave's first commit inserts its jobs as
STARTED. Each later commit follows a downloaded chunk and atomically writes its granules, results and log lines; the
last also writes the final job statuses. A granule is therefore never partially recorded, and a run interrupted at any
point can be resumed by restarting it with the same settings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.concurrency import run_concurrently
from scenelake.functions.log_lines import (
    JOB_CUT_OFF,
    JOB_FINISHED,
    JOB_INCOMPLETE,
    JOB_STARTED,
)
from scenelake.functions.predicates import first_matching_label
from scenelake.jobs.books import last_id, record_last_id
from scenelake.jobs.feed_ingest import (
    parse_and_prune_bodies,
    parse_and_materialize,
    quarantine_pages,
)
from scenelake.jobs.logbook import (
    LogLine,
    lines_to_df,
    log_lines,
    log_rows,
    logging_failures,
    mark_logged,
)
from scenelake.jobs.notifications import Notifier, build_feed_end_events
from scenelake.jobs.transfer import (
    Transfer,
    granule_updates,
    is_stored,
    build_transfer_events,
    build_transfer_log,
)
from scenelake.operators.admission import (
    decision,
    build_fetch_plan,
    first_offers,
    is_admitted,
    is_first_offer,
    filter_eligible_entries,
)
from scenelake.operators.catalogue import in_collection, products_to_offers
from scenelake.operators.joins import Batch
from scenelake.schemas import GRANULE, JOB, JOB_LOG, Table
from scenelake.scratch import materialize_with_metric
from scenelake.settings import Collection, RunClock, RunSettings
from scenelake.sources.feed import explode_page_entries
from scenelake.sources.ledger import (
    Append,
    Change,
    Ledger,
    Note,
    Replace,
    Upsert,
    retry_on_conflict,
)
from scenelake.sources.literals import create_local_df

JOB_NAME = "daily acquisition"

# The admission decision and download outcome for each job and candidate granule (offer).
FETCH_RESULT = Table.of(
    "fetch_result",
    key_size=2,
    job_id="bigint",
    uuid="string",
    run_id="bigint",
    query_day="date",
    title="string",
    ingestion_date="timestamp_ntz",
    decision="string",
    fetch_rank="int",
    previous_status="string",
    previous_checksum="string",
    download_status="string",
    checksum="string",
    s3_location="string",
    fetched_bytes="bigint",
    error_message="string",
)

_PROGRESS = "acquisition.progress"
_SET_BY_FIRST_JOB = ("title", "ingestion_date", "downloader_job_id")


class RunStopped(Exception):
    """Raised when a run receives a stop request."""


@dataclass(frozen=True)
class _RunProgress:
    """Checkpoint of the latest run, saved to the ledger with each of the run's commits.

    ``saved_in_part`` indicates that partial results may exist for unfinished days.
    """

    run_id: int = 0
    request: str = ""
    days_done: list[str] = field(default_factory=list)
    open_jobs: list[int] = field(default_factory=list)
    saved_in_part: bool = False
    finished: bool = True


class _DayJob(NamedTuple):
    """The scope of one job: the offers with this ``query_day`` and ``job_name``."""

    query_day: date
    job_name: str = JOB_NAME
    missing_pages: int = 0

    def __str__(self) -> str:
        return f"{self.query_day} {self.job_name}"


@dataclass
class _Wave:
    """Jobs that run together, keyed by id. ``begun`` jobs have started fetching; ``late`` jobs have hit the cutoff."""

    jobs: dict[int, _DayJob]
    start_time: datetime
    cutoff: datetime | None
    begun: set[int] = field(default_factory=set)
    late: set[int] = field(default_factory=set)

    @property
    def announced(self) -> list[int]:
        """Ids of the jobs whose start is logged immediately, because no cutoff can prevent them from starting."""
        return list(self.jobs)[: None if self.cutoff is None else 1]

    @property
    def reached(self) -> list[int]:
        """Ids of the jobs reached before the cutoff."""
        last_job_id = (
            max({*self.begun, *self.announced}) if self.late else max(self.jobs)
        )
        return [job_id for job_id in self.jobs if job_id <= last_job_id]

    def row(self, job_id: int, **status_fields: object) -> dict:
        day = self.jobs[job_id]
        return dict(
            id=job_id,
            job_name=day.job_name,
            start_time=self.start_time,
            date_handled=day.query_day,
            **status_fields,
        )

    def opening(self, job_id: int) -> LogLine:
        return LogLine(
            self.start_time, job_id, JOB_STARTED, f"Day: {self.jobs[job_id].query_day}"
        )

    def ending(self, job_id: int, now: datetime) -> LogLine:
        """Build a job's final log line, at ERROR level if its day is incomplete."""
        if job_id in self.late:
            return LogLine(now, job_id, JOB_CUT_OFF, f"Cut-off: {self.cutoff}", "ERROR")
        if missing_count := self.jobs[job_id].missing_pages:
            return LogLine(
                now, job_id, JOB_INCOMPLETE, f"Missing pages: {missing_count}", "ERROR"
            )
        return LogLine(now, job_id, JOB_FINISHED)


class _FetchedChunk(NamedTuple):
    """A chunk's processed ``offers`` (at most ``max_rows``) and the resulting state of their ``granules``."""

    offers: DataFrame
    granules: DataFrame
    max_rows: int


class _WaveFinalization(NamedTuple):
    """Extra data for a wave's final commit: the skipped offers and the final log line of each job reached."""

    wave: _Wave
    skipped: DataFrame
    endings: list[LogLine]


def job_name(collection: Collection) -> str:
    """Return the acquisition job name for a catalogue collection."""
    return f"{JOB_NAME} of {collection.platform} {collection.level}"


class Acquisition:
    """An acquisition run that records its state in ``ledger`` and uses ``transfer`` with the configured bucket.

    ``stop_requested`` is polled before each save. If it returns true, the current wave's jobs fail and the run raises
    ``RunStopped``. ``clock`` overrides the default clock, which starts at the configured date and time. ``notifier``
    publishes download events before each save, giving at-least-once delivery. All errors are logged, without a job id
    if no job is running.
    """

    def __init__(
        self,
        ledger: Ledger,
        transfer: Transfer,
        settings: RunSettings,
        stop_requested: Callable[[], bool] = lambda: False,
        clock: RunClock | None = None,
        notifier: Notifier | None = None,
    ):
        self.ledger, self.settings = ledger, settings
        self._spark = ledger.spark
        self._transfer = replace(
            transfer, bucket=settings.bucket, chunk_files=settings.save_every
        )
        self._stop_requested = stop_requested
        self._notifier = notifier
        self._clock = clock or RunClock(
            datetime.combine(settings.today, settings.start_time)
        )

    def nightly(
        self, pages: DataFrame, missing_pages: Mapping[date, int] | None = None
    ) -> DataFrame:
        """Process the default day, then backfill until the cutoff. Return the run's ``fetch_result`` rows.

        The main job runs in its own wave. If a budget is set, so does every other day, since its remaining budget
        depends on the preceding days. A day with ``missing_pages`` is processed from the available pages, but its job
        is marked FAILED so that the day remains pending.
        """
        settings = self.settings
        main_job, *backfill_jobs = (
            _DayJob(day, missing_pages=(missing_pages or {}).get(day, 0))
            for day in settings.days
        )
        cutoff = (
            None
            if settings.main_only
            else datetime.combine(settings.today, settings.cutoff)
        )
        with logging_failures(self.ledger, self._clock):
            # A corrupt line in a page file has no query_day, so it is quarantined by whichever run reads it.
            parsed = parse_and_materialize(
                pages.where(
                    F.col("query_day").isin(settings.days) | F.isnull("query_day")
                )
            )
            offers = self._offers(parsed, per_day=True)
            waves = (
                self._fitting_waves(backfill_jobs, offers)
                if settings.budget is None
                else ([day] for day in backfill_jobs)
            )
            return self._run(
                "nightly", offers, [[main_job], *waves], parsed, cutoff, shared=True
            )

    def catch_up(self, pages: DataFrame, waves: int = 1) -> DataFrame:
        """Backfill all days of the stored feed in ``waves`` groups, assigning each granule to its earliest day."""
        if waves < 1:
            raise ValueError(f"a run needs at least one wave, not {waves}")
        with logging_failures(self.ledger, self._clock):
            parsed, dates = materialize_with_metric(
                parse_and_prune_bodies(pages), F.sort_array(F.collect_set("query_day"))
            )
            days = [_DayJob(day) for day in dates]
            day_groups = [
                days[wave * len(days) // waves : (wave + 1) * len(days) // waves]
                for wave in range(waves)
            ]
            return self._run(
                "catch-up", self._offers(parsed, per_day=False), day_groups, parsed
            )

    def mirror(self, products: DataFrame) -> DataFrame:
        """Mirror the configured collections from the hub's catalogue, with one job per collection and day."""
        job_name_col = first_matching_label(
            {job_name(c): in_collection(c) for c in self.settings.collections}
        )
        with logging_failures(self.ledger, self._clock):
            eligible_products = products.withColumn("job_name", job_name_col).where(
                F.isnotnull("job_name")
            )
            offers = Batch.of(
                products_to_offers(
                    eligible_products, self.settings.tile_filter, keep=["job_name"]
                )
            )
            job_keys = sorted(
                offers.rows.select("job_name", "query_day").distinct().collect()
            )
            days = [_DayJob(day, name) for name, day in job_keys]
            return self._run("mirror", offers, list(self._fitting_waves(days, offers)))

    def _offers(self, parsed: DataFrame, per_day: bool) -> Batch:
        eligible_entries = filter_eligible_entries(
            explode_page_entries(parsed),
            self.settings.tile_filter,
            self.settings.collections,
        )
        return Batch.of(
            first_offers(eligible_entries, per_day).withColumn(
                "job_name", F.lit(JOB_NAME)
            )
        )

    def _fitting_waves(
        self, days: Sequence[_DayJob], offers: Batch
    ) -> Iterator[list[_DayJob]]:
        """Group each collection's consecutive days into waves of at most ``save_every`` offers.

        A day that exceeds the limit gets its own wave.
        """
        offer_counts = {}
        wave = []
        capacity = self.settings.save_every
        if offers.max_rows > capacity:
            offer_counts = {
                row[:2]: row["count"]
                for row in offers.rows.groupBy("query_day", "job_name")
                .count()
                .collect()
            }
        for day in days:
            offer_count = offer_counts.get((day.query_day, day.job_name), 0)
            if wave and (offer_count > capacity or day.job_name != wave[-1].job_name):
                yield wave
                wave, capacity = [], self.settings.save_every
            wave.append(day)
            capacity -= offer_count
        yield wave

    def _run(
        self,
        run_type: str,
        offers: Batch,
        waves: Sequence[Sequence[_DayJob]],
        parsed: DataFrame | None = None,
        cutoff: datetime | None = None,
        shared: bool = False,
    ) -> DataFrame:
        """Process the waves in order, resuming the latest run if it is unfinished and had the same settings.

        Unusable ``parsed`` pages are quarantined. Set ``shared`` if the same granule may appear on multiple days.
        """
        self._fail_open_jobs(
            RuntimeError("the job was left unfinished by a run that died")
        )
        progress, request = self._progress, f"{run_type} {self.settings.request}"
        if progress.finished or progress.request != request:
            progress = _RunProgress(progress.run_id + 1, request, finished=False)
        elif progress.saved_in_part:
            offers = Batch.of(
                offers.rows.join(
                    self._results(progress), ["query_day", "uuid"], "left_anti"
                )
            )

        pending_waves = [
            [day for day in days if str(day) not in progress.days_done]
            for days in waves
        ]
        pending_waves = [days for days in pending_waves if days]
        for wave_number, days in enumerate(pending_waves, 1):
            if self._has_passed(cutoff):
                break
            wave = self._start(
                days, cutoff, progress, parsed if wave_number == 1 else None
            )
            try:
                self._carry_out(
                    wave,
                    self._plan(wave, offers, shared),
                    is_last=wave_number == len(pending_waves),
                )
            except BaseException as error:
                self._fail_open_jobs(error)
                raise
            progress = self._progress
        return self._results(progress)

    @retry_on_conflict
    def _start(
        self,
        days: Sequence[_DayJob],
        cutoff: datetime | None,
        progress: _RunProgress,
        parsed: DataFrame | None,
    ) -> _Wave:
        """Commit a STARTED job for each day."""
        last_job_id, last_log_id = run_concurrently(
            self._spark,
            [partial(last_id, self.ledger, table) for table in (JOB, JOB_LOG)],
        )
        wave = _Wave(dict(enumerate(days, last_job_id + 1)), self._clock.now(), cutoff)
        self._commit(
            replace(progress, open_jobs=list(wave.jobs)),
            Append(JOB, create_local_df(self._spark, JOB, map(wave.row, wave.jobs))),
            record_last_id(JOB, max(wave.jobs)),
            *log_lines(
                self.ledger,
                [wave.opening(job_id) for job_id in wave.announced],
                after=last_log_id,
            ),
            *([] if parsed is None else [quarantine_pages(self.ledger, parsed)]),
        )
        return wave

    def _plan(self, wave: _Wave, offers: Batch, shared: bool) -> Batch:
        """Build a wave's fetch plan, shuffling only the granule rows that may match its offers.

        These rows are never broadcast, as that would send the whole table through the driver over successive waves.
        """
        job_id_map = F.map_from_arrays(
            F.lit([str(day) for day in wave.jobs.values()]), F.lit(list(wave.jobs))
        )
        job_id = F.try_element_at(
            job_id_map, F.concat_ws(" ", "query_day", "job_name")
        ).cast("bigint")
        wave_offers = (
            offers.rows.withColumn("job_id", job_id)
            .where(F.isnotnull("job_id"))
            .drop("job_name")
        )
        # Rebalancing and measuring the wave's subset is only worthwhile if the run has many offers overall.
        is_small_run = offers.is_small and offers.max_rows <= self.settings.save_every
        wave_batch = (
            replace(offers, rows=wave_offers)
            if is_small_run
            else Batch.of(wave_offers.hint("rebalance"))
        )
        granules = self.ledger.read(GRANULE, near=wave_batch).hint("merge")
        is_multi_job = len(wave.jobs) > 1
        plan = build_fetch_plan(
            wave_batch.rows,
            granules,
            self.settings.allow_repeat,
            self.settings.budget,
            shared and is_multi_job,
        )
        return Batch.of(
            plan.withColumn("turn", F.col("job_id"))
            if is_multi_job and wave.cutoff
            else plan
        )

    def _carry_out(self, wave: _Wave, plan: Batch, is_last: bool) -> None:
        """Fetch and commit a wave chunk by chunk. The last chunk is committed with the final job statuses."""
        chunks = self._transfer.chunks(plan.where(is_admitted()))
        fetched = self._fetch(wave, next(chunks))
        for chunk in chunks:
            self._save(replace(self._progress, saved_in_part=True), fetched)
            fetched = self._fetch(wave, chunk)

        progress, now = self._progress, self._clock.now()
        end_lines = [wave.ending(job_id, now) for job_id in wave.reached]
        completed_days = [
            str(wave.jobs[line.job_id])
            for line in end_lines
            if line.summary == JOB_FINISHED
        ]
        progress = replace(
            progress,
            days_done=progress.days_done + completed_days,
            open_jobs=[],
            saved_in_part=progress.saved_in_part
            or len(completed_days) < len(end_lines),
            finished=is_last and not wave.late,
        )
        skipped = plan.rows.where(~is_admitted())
        self._save(progress, fetched, _WaveFinalization(wave, skipped, end_lines))

    def _fetch(self, wave: _Wave, chunk: Batch) -> _FetchedChunk:
        """Transfer a chunk's files, stopping at the cutoff.

        A granule that appears on multiple days is fetched for the first. The other days then re-evaluate their
        decisions against the outcome, and those that still admit the granule fetch it again, one at a time.
        """
        deadline = (
            None if wave.cutoff is None else self._clock.unix_time_at(wave.cutoff)
        )
        is_first = F.col("is_first")
        is_postponed = F.col("receipt.outcome") == "POSTPONED"
        updated_decision = decision(
            F.col("download_status"), self.settings.allow_repeat
        )
        needs_retry = ~is_first & ~is_postponed & is_admitted()
        state_conditions = (is_first & ~is_postponed, is_postponed, needs_retry)
        job_ids_by_state = F.array(
            *(F.collect_set(F.when(cond, F.col("job_id"))) for cond in state_conditions)
        )

        attempts, pending = [], chunk
        while pending is not None:
            receipts = self._transfer.fetch_chunk(
                pending, deadline, is_first
            ).withColumns(granule_updates(self._clock))
            evaluated = receipts.withColumn(
                "decision",
                F.when(is_first, F.col("decision")).otherwise(updated_decision),
            )
            attempt, (started_ids, late_ids, retry_ids) = materialize_with_metric(
                evaluated, job_ids_by_state
            )
            wave.begun.update(started_ids)
            wave.late.update(late_ids)
            attempts.append(attempt.where(~is_postponed & ~needs_retry))
            previous_cols = {
                "previous_status": F.col("download_status"),
                "previous_checksum": F.col("checksum"),
            }
            retries = (
                attempt.where(needs_retry)
                .drop("receipt")
                .withColumns(previous_cols | {"is_first": is_first_offer()})
            )
            pending = replace(pending, rows=retries) if retry_ids else None
        if self._stop_requested():
            raise RunStopped("the run was asked to stop")

        offers = reduce(DataFrame.unionByName, attempts)
        stored_cols = {
            name: F.col(f"stored_{name}") for name in ("title", "ingestion_date")
        }
        granules = offers.where(is_first).withColumns(stored_cols)
        if len(attempts) > 1:
            agg_funcs = {
                name: F.min_by if name in _SET_BY_FIRST_JOB else F.max_by
                for name in GRANULE.columns[1:]
            }
            granules = granules.groupBy("uuid").agg(
                *(agg_funcs[name](name, "job_id").alias(name) for name in agg_funcs)
            )
        return _FetchedChunk(offers, granules, chunk.max_rows)

    def _save(
        self,
        progress: _RunProgress,
        fetched: _FetchedChunk,
        finalization: _WaveFinalization | None = None,
    ) -> None:
        """Publish a chunk's notifications, then commit its granules, results, log lines and any ``finalization``."""
        transfers = fetched.offers.where("is_first")
        results = fetched.offers
        end_lines = []
        events, lines = build_transfer_events(
            transfers, self._clock
        ), build_transfer_log(transfers, self._clock, with_fetches=True)
        if finalization:
            wave = finalization.wave
            end_lines = finalization.endings
            start_lines = [
                wave.opening(job_id)
                for job_id in wave.reached
                if job_id not in wave.announced
            ]
            lines = (
                lines_to_df(self._spark, start_lines)
                .unionByName(lines)
                .unionByName(lines_to_df(self._spark, end_lines))
            )
            events = events.unionByName(
                build_feed_end_events(self._spark, wave.reached, self._clock.now())
            )
            results = results.unionByName(
                finalization.skipped, allowMissingColumns=True
            )
            results = results.where(F.col("job_id") <= max(wave.reached))
        max_events = 3 * fetched.max_rows + len(end_lines)
        publish_tasks = (
            [partial(self._notifier.publish, events, max_events)]
            if self._notifier
            else []
        )
        result_cols = {
            "run_id": F.lit(progress.run_id),
            "fetched_bytes": F.when(
                F.col("is_first") & is_stored(), F.col("receipt.size_bytes")
            ),
            "error_message": F.col("receipt.error_message"),
        }
        data_changes = [
            Upsert(GRANULE, fetched.granules),
            Append(FETCH_RESULT, results.withColumns(result_cols)),
        ]

        @retry_on_conflict
        def commit() -> None:
            log_changes, *_ = run_concurrently(
                self._spark, [partial(log_rows, self.ledger, lines), *publish_tasks]
            )
            publish_tasks.clear()
            self._commit(
                progress,
                *data_changes,
                *log_changes,
                *(self._verdicts(finalization) if finalization else []),
            )

        self.ledger.refresh()
        commit()

    def _verdicts(self, finalization: _WaveFinalization) -> list[Change]:
        """Build the changes that set a wave's final job statuses and delete the jobs not reached before the cutoff."""
        wave = finalization.wave

        def build_final_row(end_line: LogLine) -> dict:
            if end_line.summary == JOB_FINISHED:
                return wave.row(
                    end_line.job_id, status="SUCCESS", end_time=end_line.logged_at
                )
            return wave.row(
                end_line.job_id,
                status="FAILED",
                error_summary=f"{end_line.summary}. {end_line.details}",
            )

        finalized_jobs = create_local_df(
            self._spark, JOB, map(build_final_row, finalization.endings)
        )
        if len(wave.reached) == len(wave.jobs):
            return [
                Upsert(JOB, finalized_jobs),
                record_last_id(JOB, last_id(self.ledger, JOB)),
            ]
        return [
            Replace(
                JOB,
                self.ledger.read(JOB)
                .where(~F.col("id").isin(*wave.jobs))
                .unionByName(finalized_jobs),
            )
        ]

    @retry_on_conflict
    def _fail_open_jobs(self, error: BaseException) -> None:
        """Mark the jobs of the unfinished wave, if any, as FAILED and log the error for each."""
        progress = self._progress
        if not progress.open_jobs:
            return
        lines = [
            LogLine.of_exception(self._clock.now(), job_id, error)
            for job_id in progress.open_jobs
        ]
        summary = lines[0].summary[: JOB.field("error_summary").max_length]
        failed_jobs = self.ledger.read(JOB).where(F.col("id").isin(progress.open_jobs))
        self._commit(
            replace(progress, open_jobs=[]),
            Upsert(
                JOB,
                failed_jobs.withColumns(
                    {"status": F.lit("FAILED"), "error_summary": F.lit(summary)}
                ),
            ),
            *log_lines(self.ledger, lines),
        )
        mark_logged(error)

    def _has_passed(self, cutoff: datetime | None) -> bool:
        return cutoff is not None and self._clock.now() >= cutoff

    @property
    def _progress(self) -> _RunProgress:
        return _RunProgress(**self.ledger.notes.get(_PROGRESS, {}))

    def _results(self, progress: _RunProgress) -> DataFrame:
        return self.ledger.read(FETCH_RESULT).where(F.col("run_id") == progress.run_id)

    def _commit(self, progress: _RunProgress, *changes: Change) -> None:
        self.ledger.commit(*changes, Note(_PROGRESS, asdict(progress)))


def day_totals(results: DataFrame) -> DataFrame:
    """Aggregate a run's results into daily decision counts, outcome counts and bytes fetched."""
    decision_col = F.col("decision")
    status_col = F.col("download_status")
    return results.groupBy("query_day").agg(
        F.count_if(decision_col == "INSERT").alias("inserted"),
        F.count_if(decision_col == "RETRY").alias("retried"),
        F.count_if(~is_admitted()).alias("skipped"),
        F.count_if(is_admitted()).alias("admitted"),
        F.count_if(is_admitted() & (status_col == "SUCCESS")).alias("succeeded"),
        F.count_if(is_admitted() & (status_col == "ERROR")).alias("failed"),
        F.coalesce(F.sum("fetched_bytes"), F.lit(0)).alias("fetched_bytes"),
    )
