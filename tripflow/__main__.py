"""Command line: run a tripflow job with spark-submit or ``python -m tripflow``.

    python -m tripflow report route_window_stats /data/rides --out /data/out/route_window_stats
    python -m tripflow publish /data/rides/ride_lines.parquet /data/rides/schema_versions.parquet /data/topics
    python -m tripflow backfill /data/topics/taxi_rides /data/rides/schema_versions.parquet /data/results
    python -m tripflow stream /data/topics/taxi_rides /data/rides/schema_versions.parquet /data/stream --continuous

In place of a topic table, ``backfill`` and ``stream`` read a Kafka topic named kafka://servers/topic, and
``publish --kafka`` sends to one. Both need the spark-sql-kafka connector on the classpath.

Writing jobs put their tables under the given output folder; checkpoints go under the folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json

from tripflow.plans import csv_reports, pipeline, publishing, reports, topic_reports
from tripflow.schemas import RIDE_TOPIC, value_subject
from tripflow.session import build_session
from tripflow.sources.topics import TopicTable, kafka_address, open_topic, write_kafka

REPORTS = {
    "trip_duration": reports.trip_duration,
    "route_stats": reports.route_stats,
    "pickup_counts": reports.pickup_counts,
    "dropoff_counts": reports.dropoff_counts,
    "route_window_stats": reports.route_window_stats,
    "route_window_stats_sliding": reports.route_window_stats_sliding,
    "ride_topic_decode": topic_reports.ride_topic_decode,
    "ride_topic_decode_rejects": topic_reports.ride_topic_decode_rejects,
    "ride_topic_decode_audit": topic_reports.ride_topic_decode_audit,
    "topic_route_window_stats": topic_reports.topic_route_window_stats,
    "delivery_audit": topic_reports.delivery_audit,
    "arrival_lateness": topic_reports.arrival_lateness,
    "ride_csv_validate": csv_reports.ride_csv_validate,
    "ride_csv_rejects": csv_reports.ride_csv_rejects,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripflow")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    rep = sub.add_parser("report", help="run a batch report over a table folder")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("data_dir")
    rep.add_argument("--out", help="write the result as Parquet here; otherwise show it")

    pub = sub.add_parser("publish", help="validate CSV lines and append them to the ride topic table")
    pub.add_argument("lines")
    pub.add_argument("registry")
    pub.add_argument("topics_root")
    pub.add_argument("--on-error", choices=["fail", "reject"], default="fail")
    pub.add_argument("--load-id", type=int, help="number of this load; publishing it again adds nothing")
    pub.add_argument("--kafka", help="send the load's messages to this topic too: kafka://servers/topic (needs the connector)")
    pub.add_argument("--partitions", type=int, default=publishing.RIDE_TOPIC_PARTITIONS)

    back = sub.add_parser("backfill", help="rewrite the four result topics from a ride topic table")
    back.add_argument("topic")
    back.add_argument("registry")
    back.add_argument("results_root")

    stream = sub.add_parser("stream", help="run the streaming job over a ride topic table")
    stream.add_argument("topic")
    stream.add_argument("registry")
    stream.add_argument("root")
    stream.add_argument("--continuous", action="store_true", help="keep running with a 1-second trigger")
    stream.add_argument("--window", default="30 minutes")

    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    registry_df = spark.read.parquet(args.registry) if getattr(args, "registry", None) else None

    if args.job == "report":
        df = REPORTS[args.name](spark, args.data_dir)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.job == "publish":
        topic = TopicTable(spark, args.topics_root, RIDE_TOPIC, partitions=args.partitions)
        written = publishing.publish_rides(
            spark, spark.read.parquet(args.lines), registry_df, topic,
            quarantine_path=f"{args.topics_root}/_quarantine", on_error=args.on_error, load=args.load_id,
        )
        if args.kafka:
            write_kafka(topic.read(args.load_id) if args.load_id is not None else topic.latest(), *kafka_address(args.kafka))
        print(json.dumps({"messages": sum(written.values()), "partitions": written}))
    elif args.job == "backfill":
        from tripflow.operators.registry import bind_schemas

        values = bind_schemas(registry_df, value_subject(RIDE_TOPIC))
        print(json.dumps(publishing.backfill(spark, open_topic(spark, args.topic, False), values, args.results_root)))
    elif args.job == "stream":
        from tripflow.operators.registry import bind_schemas

        values = bind_schemas(registry_df, value_subject(RIDE_TOPIC))
        pipeline.run_pipeline(spark, open_topic(spark, args.topic, True), values, args.root,
                              available_now=not args.continuous, window=args.window)


if __name__ == "__main__":
    main()
