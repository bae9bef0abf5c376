"""Run a job by name: ``python -m lodgerank JOB DATA_DIR``. Omit the job name to list all jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from lodgerank.catalogue import discover_jobs
from lodgerank.session import build_session
from lodgerank.sources.outputs import Outputs
from lodgerank.sources.scratch import scratch_scope


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the requested job from ``offered`` (default: the catalogue), show its result and optionally write it."""
    offered = offered or discover_jobs()
    parser = _build_parser(offered)
    options = vars(parser.parse_args(argv))
    name = options["job"]
    if name is None:
        parser.print_help()
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lodgerank").setLevel(logging.INFO)
    spark = build_session(f"lodgerank {name}", options["local"])
    job = offered[name]
    job_kwargs = {
        key: value
        for key, value in options.items()
        if key in inspect.signature(job).parameters
    }
    with scratch_scope():
        result = job(spark, **job_kwargs)
        if options["out_dir"]:
            result = Outputs.of(spark, name, options["out_dir"])["result"].write(result)
        result.show(truncate=60)


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lodgerank", description="Search-ranking analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--out-dir",
            help="folder for the result and for the tables that the job writes",
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, not on a cluster",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "out_dir"):
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **_argument_options(parameter),
                )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Infer the argparse ``type`` and ``nargs`` from a parameter's default value."""
    if isinstance(parameter.default, tuple):
        return {"type": type(parameter.default[0]), "nargs": "+"}
    return {"type": str if parameter.default is None else type(parameter.default)}


if __name__ == "__main__":
    main()
