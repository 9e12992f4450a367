"""Command-line entry points for the streaming jobs.

    python -m postpulse.cli trends  --posts DIR --out DIR --checkpoint DIR [TERM ...]
    python -m postpulse.cli monitor --posts DIR --out DIR --checkpoint DIR [TERM ...]
    python -m postpulse.cli archive --posts DIR --out DIR --checkpoint DIR [--format parquet|csv|text] [TERM ...]
    python -m postpulse.cli index   --posts DIR --out DIR --checkpoint DIR --profiles PATH --lexicon PATH [TERM ...]
    python -m postpulse.cli feed    --posts DIR --out DIR --checkpoint DIR --profiles PATH --lexicon PATH [TERM ...]
    python -m postpulse.cli ingest  --messages DIR --out DIR --checkpoint DIR

Terms are positional; the archive job tracks the six health terms when none
are given, the others keep every post.  ``--once`` processes what has landed
and stops instead of running continuously.
"""

from __future__ import annotations

import argparse

from postpulse.operators.posts import HEALTH_TERMS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="postpulse")
    sub = p.add_subparsers(dest="job", required=True)
    for job in ("trends", "monitor", "archive", "index", "feed", "ingest"):
        s = sub.add_parser(job)
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--once", action="store_true")
        s.add_argument("--max-files", type=int, default=None, help="landed files per micro-batch")
        s.add_argument("--interval", default=None, help="micro-batch interval, e.g. '2 seconds'")
        if job == "ingest":
            s.add_argument("--messages", required=True)
            continue
        s.add_argument("--posts", required=True)
        s.add_argument("terms", nargs="*")
        if job == "archive":
            s.add_argument("--format", default="parquet", choices=("parquet", "csv", "text"))
        if job in ("index", "feed"):
            s.add_argument("--profiles", required=True, help="profile files (JSON) or a profile table")
            s.add_argument("--profiles-format", default="json")
            s.add_argument("--lexicon", required=True, help="lexicon table (word, polarity)")
            s.add_argument("--index", default="posts")
    return p


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    from postpulse.sources.profiles import read_language_profiles
    from postpulse.streaming import jobs

    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"postpulse-{args.job}").getOrCreate()
    common = dict(available_now=args.once, interval=args.interval, max_files=args.max_files)
    if args.job == "trends":
        queries = [jobs.start_trends(spark, args.posts, args.out, args.checkpoint, lengths=(30, 10), k=10,
                                     terms=args.terms, **common)]
    elif args.job == "monitor":
        queries = [
            jobs.start_trends(spark, args.posts, args.out, f"{args.checkpoint}/trends", lengths=(60, 10), k=5,
                              terms=args.terms, header_lengths=(10,), **common),
            jobs.start_listings(spark, args.posts, args.out, f"{args.checkpoint}/listings",
                                terms=args.terms, **common)]
    elif args.job == "archive":
        queries = jobs.start_archive(spark, args.posts, args.out, args.checkpoint,
                                     terms=args.terms or HEALTH_TERMS, fmt=args.format, **common)
    elif args.job in ("index", "feed"):
        profiles = read_language_profiles(spark, args.profiles, args.profiles_format)
        lexicon = spark.read.parquet(args.lexicon)
        if args.job == "index":
            queries = [jobs.start_index(spark, args.posts, args.out, args.checkpoint, profiles, lexicon,
                                        index=args.index, terms=args.terms, **common)]
        else:
            queries = [jobs.start_sentiment_feed(spark, args.posts, args.out, args.checkpoint, profiles,
                                                 lexicon, terms=args.terms, **common)]
    else:
        queries = [jobs.start_ingest(spark, args.messages, args.out, args.checkpoint, **common)]
    jobs.await_all(queries)


if __name__ == "__main__":
    main()
