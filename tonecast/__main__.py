import sys

from tonecast.cli import main

sys.exit(main())
