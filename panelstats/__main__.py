import sys

from panelstats.cli import main

sys.exit(main())
