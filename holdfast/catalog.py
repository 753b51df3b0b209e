"""Registry of jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.plans import (
    business,
    evaluation,
    explanation,
    exploration,
    preparation,
    rebuild,
    request_log,
    store,
    training,
)
from holdfast.streaming import request_streams, update_streams

Job = Callable[..., DataFrame]

JOB_CATEGORIES = {
    "Customer store": store,
    "Business questions": business,
    "Exploration": exploration,
    "Training data": preparation,
    "Training and tuning": training,
    "Evaluation": evaluation,
    "Explanation and retention": explanation,
    "Scoring requests": request_log,
    "Request streams": request_streams,
    "Update streams": update_streams,
    "Everything in order": rebuild,
}


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return required_params == [
        "spark",
        "data_dir",
    ] and signature.return_annotation.startswith("DataFrame")


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in `module` that require only `spark` and `data_dir` and return a DataFrame."""
    module_funcs = [
        obj
        for obj in vars(module).values()
        if inspect.isfunction(obj) and inspect.getmodule(obj) is module
    ]
    return {
        func.__name__: func
        for func in module_funcs
        if func.__name__[0] != "_" and _is_job(func)
    }


JOBS = {
    name: job
    for module in JOB_CATEGORIES.values()
    for name, job in discover_jobs(module).items()
}
