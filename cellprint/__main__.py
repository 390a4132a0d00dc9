"""Command line: ``python -m cellprint <job> --tables DIR --out DIR``."""

from cellprint.jobs import main

main()
