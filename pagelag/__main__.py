import sys

from pagelag.cli import main

sys.exit(main())
