import sys

from reelmill.cli import main

sys.exit(main())
