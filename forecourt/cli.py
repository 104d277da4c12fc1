"""Command-line interface: ``python -m forecourt COMMAND --help``.

Each function in ``COMMANDS`` becomes a subcommand, with its parameters exposed as options. Dataclass parameters are
expanded into one option per field.
"""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from inspect import Parameter, getdoc, signature
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from forecourt.commands import COMMANDS
from forecourt.session import build_session
from forecourt.workspace import scratch_scope


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Literal:
        return {"choices": type_args}
    if origin is UnionType:
        return _argparse_kwargs(type_args[0])
    if origin is tuple:
        return {"nargs": len(type_args), **_argparse_kwargs(type_args[0])}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in signature(target).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        default = parameter.default
        if is_dataclass(annotation):
            _add_options(
                parser.add_argument_group(annotation.__name__, getdoc(annotation)),
                annotation,
            )
        elif default is not Parameter.empty:
            parser.add_argument(
                flag,
                default=default,
                help=f"default: {default}",
                **_argparse_kwargs(annotation),
            )
        elif name != "spark":
            parser.add_argument(flag, required=True, **_argparse_kwargs(annotation))


def _call_with_options(target: Callable, options: dict[str, Any]) -> Any:
    kwargs = {
        name: (
            _call_with_options(parameter.annotation, options)
            if is_dataclass(parameter.annotation)
            else options[name]
        )
        for name, parameter in signature(target).parameters.items()
    }
    return target(**kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="forecourt",
        description="Analytics for dealer listings and classified ads.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        docstring = getdoc(command)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            command,
        )
    options = vars(parser.parse_args(argv))

    spark = build_session(f"forecourt {options['command']}")
    with scratch_scope(spark):
        _call_with_options(COMMANDS[options["command"]], {**options, "spark": spark})
