import sys

from weekloom.cli import main

sys.exit(main())
