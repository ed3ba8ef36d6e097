"""Named jobs over a data folder, each a function of (spark, data_dir)."""

from lendwise.plans import jobs, queries, runs

MODULES = (queries, jobs, runs,)


def job(name: str):
    """The job function called `name`, from whichever plan module defines it."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(name)
