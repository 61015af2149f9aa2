import sys

from convolens.cli import main

sys.exit(main())
