import sys

from groundstop.cli import main

sys.exit(main())
