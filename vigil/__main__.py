"""Run one job and write its result.

    python -m vigil vigil.plans.dashboards:system_pod_memory <tables folder> <output folder> [parquet|csv|json]

The job is named by module and function; it receives ``(spark, tables folder)``
and its result is written to the output folder in the chosen format.
"""

from __future__ import annotations

import importlib
import sys

from vigil.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) not in (3, 4) or ":" not in argv[0]:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    module, func = argv[0].split(":", 1)
    job = getattr(importlib.import_module(module), func)
    fmt = argv[3] if len(argv) == 4 else "parquet"
    spark = build_session(app=f"vigil-{func}")
    writer = job(spark, argv[1]).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(argv[2])
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
