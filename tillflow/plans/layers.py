"""Steps shared by batch and streaming jobs, each publishing one segment of a layer's outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillflow.operators import logs, routing
from tillflow.session import cached, run_concurrently
from tillflow.warehouse import Warehouse


def publish_clean_logs(
    house: Warehouse,
    parsed_log: DataFrame,
    segment: str,
    filter_new_flags: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Split a parsed log into the start, page, display and dirty topics.

    `filter_new_flags` receives each device's first new-visitor flag and returns those that remain valid.
    The log is read several times, so it should be cached or materialized.
    """
    clean, dirty = logs.split_dirty(parsed_log)
    starts, pages = logs.split_log(clean)

    def publish_starts_and_pages() -> None:
        first_new_flags = filter_new_flags(logs.get_first_new_flags(parsed_log))
        run_concurrently(
            house.spark,
            lambda: house.topic("start_log").append(
                logs.repair_new_flag(starts, first_new_flags), segment
            ),
            lambda: house.topic("clean_page_log").append(
                logs.repair_new_flag(pages, first_new_flags), segment
            ),
        )

    run_concurrently(
        house.spark,
        publish_starts_and_pages,
        lambda: house.topic("dirty_log").append(dirty, segment),
        lambda: house.topic("display_log").append(
            logs.explode_displays(pages), segment
        ),
    )


class ChangeRouter:
    """Routes successive batches of changes according to the active routing rules.

    A single dimension store is reused across batches so that it can clean up the segments it has
    compacted. Rules are revalidated only when they change.
    """

    def __init__(self, house: Warehouse):
        self._house = house
        self._store = house.dimension_store()
        self._rules_judged: tuple | None = None

    def ensure_tables(self, rule_changes: DataFrame) -> None:
        """Create the dimension tables required by the rules, and report each rejected rule once."""
        version = tuple(rule_changes.agg(F.max("seq"), count("*")).first())
        if version == self._rules_judged:
            return
        validation_results = routing.judge_dimension_rules(rule_changes)
        run_concurrently(
            self._house.spark,
            lambda: self._store.create_all(
                routing.get_dimension_layouts(validation_results)
            ),
            lambda: self._report_refused(validation_results),
        )
        self._rules_judged = version

    def publish(self, changes: DataFrame, segment: str) -> None:
        """Upsert dimension changes, then publish facts, and write routing notes for the remaining changes.

        Dimensions are written first so that fact consumers can look up the referenced dimension rows.
        """
        house = self._house
        rule_changes = house.read("rule_changes")
        self.ensure_tables(rule_changes)
        routed = routing.route_changes(
            changes, rule_changes, house.settings.honor_rule_deletes
        )
        with cached(
            routing.validate_routes(routed, self._store.layout_rows())
        ) as validated_routes:
            facts, dimension_changes, notes = routing.split_routes(validated_routes)

            def write_dimensions_then_facts() -> None:
                self._store.upsert(dimension_changes)
                house.family("facts").append(facts, segment)

            notes_topic = house.topic("routing_notes")
            run_concurrently(
                house.spark,
                write_dimensions_then_facts,
                lambda: notes_topic.append(notes, segment),
            )

    def _report_refused(self, validation_results: DataFrame) -> None:
        topic = self._house.topic("refused_rules")
        rejected_rules = validation_results.filter(col("problem").isNotNull()).join(
            topic.read(), "seq", "anti"
        )
        max_seq = rejected_rules.agg(F.max("seq")).first()[0]
        if max_seq is not None:
            topic.append(rejected_rules, f"through-{max_seq:020d}")
