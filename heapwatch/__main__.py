"""``python -m heapwatch``: the command line of :mod:`heapwatch.cli`."""

import sys

from heapwatch.cli import main

sys.exit(main())
