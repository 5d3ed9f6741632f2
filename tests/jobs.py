"""Lookup of the end-to-end jobs by name."""

import importlib

PLAN_MODULES = ["catalog", "titles", "genres", "users", "timeline", "quality", "feed", "curves", "tags", "movies",
                "inference", "streams"]


def all_jobs() -> dict:
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"reelscope.plans.{name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not attr.startswith("_"):
                jobs[attr] = fn
    return jobs
