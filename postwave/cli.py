"""Command-line entry points for the long-running jobs.

    python -m postwave.cli language-windows --master local[4] --brokers host:9092 --topic tweets
    python -m postwave.cli language-windows --folder /data/topic --checkpoint /shared/ckpt

Each job reads a topic from Kafka (``--brokers``) or from a folder of parquet files
with the topic envelope columns (``--folder``), checkpoints below ``--checkpoint`` and
runs until stopped (or, with ``--drain``, until the available input is processed).
"""

from __future__ import annotations

import argparse

from postwave.config import INDEX_RESOURCE, POST_TOPIC, RECORD_TOPIC
from postwave.session import build_session


def _source(args, topic):
    from postwave.streaming.sources import TopicSource
    return TopicSource(topics=[args.topic or topic], brokers=args.brokers, folder=args.folder,
                       file_glob=args.glob, readers=args.readers,
                       starting_offsets=args.starting_offsets)


def run(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job until it ends (or until stopped)."""
    parser = argparse.ArgumentParser(prog="postwave")
    parser.add_argument("job", choices=["language-windows", "ai-mentions", "print-messages",
                                        "batch-views", "index-records", "windows-to-index",
                                        "reply-join", "publish-json", "publish-delimited"])
    parser.add_argument("--master")
    parser.add_argument("--brokers")
    parser.add_argument("--topic")
    parser.add_argument("--folder", help="file transport folder instead of Kafka")
    parser.add_argument("--glob", help="which files of the folder hold the topic")
    parser.add_argument("--tables", help="folder with feed_lines, keyword_lists, zone_offsets")
    parser.add_argument("--checkpoint", required=True, help="shared folder for checkpoints and outputs")
    parser.add_argument("--mode", default="complete", choices=["complete", "append", "update"])
    parser.add_argument("--readers", type=int)
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--batch-size", type=int)
    parser.add_argument("--linger-ms", type=int)
    parser.add_argument("--out-topic")
    parser.add_argument("--index", default=None, help=f"search index resource, e.g. {INDEX_RESOURCE}")
    parser.add_argument("--drain", action="store_true", help="stop once the available input is processed")
    parser.add_argument("--max-reply-delay",
                        help="reply-join: bound the join state to replies within this delay, e.g. '2 days'")
    parser.add_argument("--state-partitions", type=int,
                        help="state partitions of a new streaming query (default: 16)")
    args = parser.parse_args(argv)

    spark = build_session(args.master, f"postwave-{args.job}", checkpoint_dir=args.checkpoint)
    ckpt = f"{args.checkpoint.rstrip('/')}/{args.job}"

    from postwave.streaming import jobs, sinks
    from postwave.streaming.sources import parallel_reading

    if args.job in ("publish-json", "publish-delimited"):
        from postwave.plans import feed_jobs
        table = (feed_jobs.publish_json_feed if args.job == "publish-json"
                 else feed_jobs.publish_delimited_feed)(spark, args.tables)
        sinks.publish_batch(table, args.out_topic or (POST_TOPIC if args.job == "publish-json" else RECORD_TOPIC),
                            brokers=args.brokers, folder=args.folder,
                            batch_size=args.batch_size, linger_ms=args.linger_ms)
        return
    with parallel_reading(spark, args.readers):
        with jobs.state_width(spark, args.state_partitions):
            query = _start_stream(spark, args, ckpt)
        query.awaitTermination()


def _start_stream(spark, args, ckpt):
    from postwave.streaming import jobs, sinks
    from postwave.streaming.sources import topic_stream

    if args.job == "language-windows":
        counts = jobs.language_window_counts(topic_stream(spark, _source(args, POST_TOPIC)),
                                             evict=args.mode != "complete")
        query = jobs.with_trigger(sinks.print_table(counts, args.mode, f"{ckpt}/result"), f"{ckpt}/checkpoint",
                                  once=args.drain, interval="0 seconds").start()
    elif args.job == "windows-to-index":
        counts = jobs.language_window_counts(topic_stream(spark, _source(args, POST_TOPIC)), evict=False)
        writer = counts.writeStream.outputMode("update").foreachBatch(
            sinks.index_writer(f"{ckpt}/index", ["window_start", "lang"], args.index))
        query = jobs.with_trigger(writer, f"{ckpt}/checkpoint", once=args.drain).start()
    elif args.job == "ai-mentions":
        mentions = jobs.raw_mentions(topic_stream(spark, _source(args, POST_TOPIC)), "Artificial Intelligence")
        query = jobs.with_trigger(sinks.preview(mentions), f"{ckpt}/checkpoint", once=args.drain).start()
    elif args.job == "print-messages":
        from postwave.functions.json_posts import payload_text
        texts = topic_stream(spark, _source(args, POST_TOPIC)).select(payload_text().alias("value"))
        query = jobs.with_trigger(sinks.print_on_workers(texts), f"{ckpt}/checkpoint", once=args.drain).start()
    elif args.job == "batch-views":
        from postwave.plans.batch_views import flat_posts
        posts = flat_posts(topic_stream(spark, _source(args, POST_TOPIC)))
        query = jobs.each_batch(posts, jobs.batch_views_writer(ckpt), f"{ckpt}/checkpoint", once=args.drain)
    elif args.job in ("index-records", "reply-join"):
        from postwave.sources.tables import ZONE_OFFSETS, read_table
        from postwave.sources.zones import zone_lookup
        zones = zone_lookup(read_table(spark, args.tables, ZONE_OFFSETS))
        stream = topic_stream(spark, _source(args, RECORD_TOPIC))
        if args.job == "index-records":
            stream = jobs.distinct_deliveries(stream)
            handle = jobs.index_records_batch(zones, f"{ckpt}/index", f"{ckpt}/rejects", args.index)
            query = jobs.each_batch(stream, handle, f"{ckpt}/checkpoint", once=args.drain)
        else:
            pairs = jobs.reply_pairs_stream(stream, zones, args.max_reply_delay)
            query = jobs.with_trigger(sinks.print_table(pairs, "append", f"{ckpt}/result"), f"{ckpt}/checkpoint",
                                      once=args.drain).start()
    return query


if __name__ == "__main__":
    run()
