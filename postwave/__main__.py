"""``python -m postwave <job> ...`` runs the command-line launcher."""

from postwave.cli import run

run()
