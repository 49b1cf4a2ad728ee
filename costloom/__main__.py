import sys

from costloom.cli import main

sys.exit(main())
