"""``python -m quarry <module>.<function> <data_dir> ...``: see :mod:`quarry.cli`."""

from quarry.cli import main

main()
