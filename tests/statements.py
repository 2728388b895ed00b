"""Reference SQL stored alongside the warehouse jobs, keyed by job name."""

from pathlib import Path

import martwright

STATEMENTS = {
    path.stem: path.read_text(encoding="utf-8")
    for package in ("plans", "streaming")
    for path in sorted(Path(martwright.__file__).with_name(package).rglob("*.sql"))
}
