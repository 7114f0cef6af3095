"""Entry point for ``python -m erstwhile``."""

from erstwhile.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
