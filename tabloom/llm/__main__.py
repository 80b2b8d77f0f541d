"""CLI entry point for corpus jobs: ``python -m tabloom.llm JOB INPUT_DIR [--output DIR] [--set NAME=VALUE]``."""

from tabloom import llm
from tabloom.__main__ import main

if __name__ == "__main__":
    main(packages=[llm])
