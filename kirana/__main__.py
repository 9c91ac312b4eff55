"""Run one job from the command line and write its result as Parquet.

    python -m kirana billing.audit_invoice_prices --root /data/backoffice --out /data/out/audit
    python -m kirana --list

``<module>.<job>`` names a ``run_<job>(spark, root)`` entry point of ``kirana.plans`` or
``kirana.streaming.jobs``; the tables are read from ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import kirana.plans
from kirana.session import build_session

MODULES = [f"kirana.plans.{m.name}" for m in pkgutil.iter_modules(kirana.plans.__path__)] + ["kirana.streaming.jobs"]


def jobs() -> dict[str, object]:
    found = {}
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        short = mod_name.rsplit(".", 1)[-1]
        for name in dir(mod):
            if name.startswith("run_") and callable(getattr(mod, name)) and \
                    getattr(mod, name).__module__ == mod_name:
                found[f"{short}.{name[4:]}"] = getattr(mod, name)
    return found


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m kirana", description=__doc__.split("\n\n")[0])
    p.add_argument("job", nargs="?", help="<module>.<job>, e.g. billing.audit_invoice_prices")
    p.add_argument("--root", help="folder holding <table>.parquet for every table")
    p.add_argument("--out", help="where to write the result as Parquet")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    p.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    a = p.parse_args(argv)
    found = jobs()
    if a.list or not a.job:
        print("\n".join(sorted(found)))
        return
    if a.job not in found or not a.root or not a.out:
        p.error(f"need a known job, --root and --out (see --list); got {a.job!r}")
    spark = build_session(a.master, app=f"kirana {a.job}", cluster=a.cluster)
    found[a.job](spark, a.root).write.mode("errorifexists").parquet(a.out)
    print(f"wrote {a.out}")


if __name__ == "__main__":
    main()
