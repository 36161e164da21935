"""Collect query plans and stage metrics for all Spark jobs started by a block of code."""

import re
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from tests.support.settings import changed_settings


@dataclass
class ExecutionStats:
    find_stage: Callable
    plans: list[str] = field(default_factory=list)
    stages: set[int] = field(default_factory=set)

    @property
    def shuffled_rows(self):
        """Total shuffle records written. Raises rather than undercount if Spark evicted a stage."""
        return sum(
            self.find_stage(stage_id).shuffleWriteRecords() for stage_id in self.stages
        )

    @property
    def rows_read(self):
        """Total rows read from files, including inputs, stored tables and intermediate copies."""
        return sum(self.find_stage(stage_id).inputRecords() for stage_id in self.stages)

    @property
    def most_tasks(self):
        """Maximum number of tasks in any stage."""
        return max(self.find_stage(stage_id).numTasks() for stage_id in self.stages)

    def scans_of(self, table_name):
        """Count the query plans that scan the given input table."""
        return sum(
            bool(re.search(rf"/{table_name}\.parquet", plan)) for plan in self.plans
        )


@contextmanager
def work_done(spark):
    """Yield an `ExecutionStats` that is populated when the block exits."""
    sc = spark._jsc.sc()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        sc.listenerBus().waitUntilEmpty()
        executions = sql_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    stats = ExecutionStats(sc.statusStore().lastStageAttempt)
    first_id = get_last_execution_id() + 1
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield stats
    for execution in map(
        sql_store.execution, range(first_id, get_last_execution_id() + 1)
    ):
        if execution.isDefined():
            stats.plans.append(execution.get().physicalPlanDescription())
            stats.stages.update(as_java(execution.get().stages()))
