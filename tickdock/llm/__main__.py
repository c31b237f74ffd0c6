"""Run a corpus processing step on Parquet, token or WARC files."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickdock.cli.options import Options
from tickdock.llm.decontamination import Decontaminator
from tickdock.llm.jaccard.forest import Forest
from tickdock.llm.jaccard.join import JaccardJoin
from tickdock.llm.language import LanguageModel
from tickdock.llm.licenses import LicenseScanner
from tickdock.llm.packing import Packer
from tickdock.llm.quality import apply_quality_rules
from tickdock.llm.secrets import SecretScanner
from tickdock.llm.token_files import TokenFormat, count_tokens, write_token_files
from tickdock.llm.urls import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tickdock.llm.warc.reader import read_warc
from tickdock.llm.warc.revisits import resolve_revisits
from tickdock.llm.warc.writer import write_warc
from tickdock.session import build_session, materialize

Action = Callable[[SparkSession, Options], DataFrame | None]


def _pack(spark: SparkSession, options: Options) -> DataFrame:
    """Pack documents into training sequences."""
    packer = Packer(options.capacity, options.end_id, tokenizer=options.tokenizer)
    return packer.sequences(packer.pack(spark.read.parquet(options.input)))


def _quality(spark: SparkSession, options: Options) -> DataFrame:
    """Score documents against the quality rules."""
    return apply_quality_rules(spark.read.parquet(options.input))


def _urls(spark: SparkSession, options: Options) -> DataFrame:
    """Classify pages as allowed or blocked by URL."""
    rules = [
        UrlRule.parse(kind, pattern)
        for kind in (BLOCK, ALLOW)
        for pattern in vars(options)[kind]
    ]
    model = UrlModel.fit(spark.read.parquet(options.labelled))
    return classify_urls(spark.read.parquet(options.input), model, rules)


def _near_duplicates(spark: SparkSession, options: Options) -> DataFrame:
    """Find near-duplicates and output clusters, pairs or one document per cluster."""
    join = JaccardJoin(
        spark.read.parquet(options.input), forest=Forest(options.threshold)
    )
    return {"classes": join.classes, "pairs": join.pairs, "kept": join.keep_one}[
        options.result
    ]()


def _decontaminate(spark: SparkSession, options: Options) -> DataFrame:
    """Report benchmark contamination, remove the matching spans or drop the affected documents."""
    decontaminator = Decontaminator(spark.read.parquet(options.benchmark))
    handlers = {
        "report": decontaminator.scan,
        "cut": decontaminator.cut_spans,
        "drop": decontaminator.drop_documents,
    }
    return handlers[options.mode](spark.read.parquet(options.input))


def _licenses(spark: SparkSession, options: Options) -> DataFrame:
    """Detect licenses in documents."""
    return LicenseScanner().scan(spark.read.parquet(options.input))


def _tokenize(spark: SparkSession, options: Options) -> None:
    """Tokenize documents and write flat token files."""
    token_format = TokenFormat(options.separator, options.id_type)
    write_token_files(
        spark.read.parquet(options.input), options.out, token_format, options.tokenizer
    )


def _count_tokens(spark: SparkSession, options: Options) -> DataFrame:
    """Count tokens per document in flat token files."""
    return count_tokens(
        spark, options.input, TokenFormat(options.separator, options.id_type)
    )


def _write_warc(spark: SparkSession, options: Options) -> None:
    """Write pages to WARC files."""
    write_warc(spark.read.parquet(options.input), options.out)


def _read_warc(spark: SparkSession, options: Options) -> DataFrame:
    """Read records from WARC files."""
    records = read_warc(spark, options.input)
    return (
        resolve_revisits(materialize(records, "records"))
        if options.resolve
        else records
    )


def _secrets(spark: SparkSession, options: Options) -> DataFrame:
    """Scan documents for secrets and report or redact them."""
    scanner = SecretScanner()
    docs = spark.read.parquet(options.input)
    if options.redact:
        return docs.withColumn("text", scanner.redacted(docs["text"]))
    return scanner.scan(docs)


def _languages(spark: SparkSession, options: Options) -> DataFrame:
    """Detect the language of each document."""
    model = LanguageModel.fit(spark.read.parquet(options.labelled))
    return model.identify(spark.read.parquet(options.input))


_TOKENIZER_OPTIONS = {
    "--tokenizer": {"help": "tokenizer file; else the byte-level one in $TOKENIZER_DIR"}
}
_TOKEN_FORMAT_OPTIONS = {
    "--separator": {"type": int, "default": TokenFormat.separator},
    "--id-type": {"choices": ["<u2", "<u4"], "default": TokenFormat.id_type},
}
_URL_RULE_KWARGS = {"nargs": "*", "default": [], "metavar": "HOST/PATH"}
_COMMANDS: dict[Action, dict[str, dict]] = {
    _pack: {
        "--capacity": {"type": int, "default": Packer.capacity},
        "--end-id": {"type": int, "default": Packer.end_id},
        **_TOKENIZER_OPTIONS,
    },
    _quality: {},
    _urls: {
        "--labelled": {"required": True, "help": "Parquet table of url and blocked"},
        f"--{BLOCK}": _URL_RULE_KWARGS,
        f"--{ALLOW}": _URL_RULE_KWARGS,
    },
    _near_duplicates: {
        "--threshold": {"type": float, "default": Forest.threshold},
        "--result": {"choices": ["classes", "pairs", "kept"], "default": "classes"},
    },
    _decontaminate: {
        "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
        "--mode": {"choices": ["report", "cut", "drop"], "default": "report"},
    },
    _licenses: {},
    _tokenize: {**_TOKEN_FORMAT_OPTIONS, **_TOKENIZER_OPTIONS},
    _count_tokens: _TOKEN_FORMAT_OPTIONS,
    _write_warc: {},
    _read_warc: {
        "--resolve": {"action": "store_true", "help": "give revisits their payloads"}
    },
    _secrets: {"--redact": {"action": "store_true"}},
    _languages: {
        "--labelled": {"required": True, "help": "Parquet table of text and lang"}
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    parser = ArgumentParser(prog="python -m tickdock.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, flags in _COMMANDS.items():
        name = action.__name__.strip("_").replace("_", "-")
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        command.add_argument("input", help="file or folder to read")
        command.add_argument("out", help="new folder for the result")
        for flag, kwargs in flags.items():
            command.add_argument(flag, **kwargs)
    options = parser.parse_args(argv)
    result = options.action(SparkSession.getActiveSession() or build_session(), options)
    if result is not None:
        result.write.parquet(options.out)


if __name__ == "__main__":
    main()
