import sys

from martwright.cli import main

sys.exit(main())
