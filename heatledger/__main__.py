import sys

from heatledger.cli import main

sys.exit(main())
