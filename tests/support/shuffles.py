"""Helpers for counting the rows that Spark shuffles."""


def _shuffle_rows_by_stage(spark):
    """Return the shuffle write record count of every stage so far, keyed by stage ID."""
    context = spark._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    all_statuses = None
    scala_stages = context.statusStore().stageList(
        all_statuses, False, False, no_quantiles, None
    )
    stages = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_stages)
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}


def count_shuffled_rows(spark, action):
    """Call `action` and return the total shuffle records written by the jobs it triggers."""
    previous_stages = _shuffle_rows_by_stage(spark)
    action()
    return sum(
        n
        for stage_id, n in _shuffle_rows_by_stage(spark).items()
        if stage_id not in previous_stages
    )
