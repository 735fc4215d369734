"""Command-line interface: ``python -m fieldbrief <job> --source <folder>``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fieldbrief import plans
from fieldbrief.models import HttpChatClient, Model, ModelClient
from fieldbrief.session import build_session
from fieldbrief.sources.tables import OTHER_TABLES, Source

Job = Callable[..., DataFrame]

logger = logging.getLogger(__name__)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the :mod:`fieldbrief.plans` modules, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if not info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="fieldbrief")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, table=None)
        subparser.add_argument(
            "--source", required=True, help="a folder, or catalog:<database>"
        )
        if job.__annotations__["source"] == Source:
            subparser.add_argument(
                "--table",
                nargs=2,
                action="append",
                metavar=("NAME", "LOCATION"),
                help="read one table from elsewhere: a path, catalog:<name> or folder:<path>",
            )
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        for param_name, default in _settings(job).items():
            subparser.add_argument(
                f"--{param_name.replace('_', '-')}", **_infer_argument_options(default)
            )
        if dry_run_models := _get_dry_run_models(job):
            _add_model_options(
                subparser, needs_endpoint=None in dry_run_models.values()
            )
    return parser


def get_job_kwargs(options: argparse.Namespace) -> dict[str, object]:
    """Convert the parsed command-line options to keyword arguments for the job."""
    models = {
        name: _build_model(options, stub_model)
        for name, stub_model in _get_dry_run_models(options.job).items()
    }
    return {name: getattr(options, name) for name in _settings(options.job)} | models


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    source = options.source
    if options.table:
        source = {OTHER_TABLES: source, **dict(options.table)}
    result_df = options.job(build_session(), source, **get_job_kwargs(options))
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _settings(job: Job) -> dict[str, object]:
    """Return the job's optional parameters and their defaults, excluding models and clients."""
    return {
        param.name: param.default
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
        and param.annotation not in (Model, Sequence[ModelClient])
    }


def _get_dry_run_models(job: Job) -> dict[str, Model | None]:
    """Map each of the job's model parameters to its dry-run model, or None if it has no default."""
    return {
        param.name: None if param.default is param.empty else param.default
        for param in inspect.signature(job).parameters.values()
        if param.annotation is Model
    }


def _infer_argument_options(default: object) -> dict[str, object]:
    if default is None:
        return {"help": "default: a new folder in spark.checkpoint.dir"}
    if isinstance(default, bool):
        return {"action": "store_true"}
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, tuple):
        return {"nargs": "+", **common_kwargs}
    return {"type": type(default), **common_kwargs}


def _add_model_options(parser: argparse.ArgumentParser, needs_endpoint: bool) -> None:
    model_group = parser.add_argument_group(
        "language model", "Without an endpoint, this is a dry run."
    )
    model_group.add_argument(
        "--endpoint",
        action="append",
        required=needs_endpoint,
        help="a chat URL; repeat it for a fallback",
    )
    model_group.add_argument("--model-name", help="sent as 'model' with every request")
    model_group.add_argument(
        "--token-variable", help="the executors' variable that holds the token"
    )
    model_group.add_argument(
        "--max-concurrent-calls", type=int, help="a limit for the whole cluster"
    )
    model_group.add_argument(
        "--revision", help="a new one asks everything again; default: model name"
    )


def _build_model(options: argparse.Namespace, stub_model: Model | None) -> Model:
    if not options.endpoint:
        logger.warning(
            "No --endpoint was given, so a stand-in answers in place of a model."
        )
        return stub_model
    request_params = {"model": options.model_name} if options.model_name else {}
    clients = [
        HttpChatClient(url, options.token_variable, request_params)
        for url in options.endpoint
    ]
    revision = options.revision or options.model_name or ""
    return Model(clients, options.max_concurrent_calls, revision=revision)
