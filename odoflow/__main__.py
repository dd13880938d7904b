import sys

from odoflow.cli import main

sys.exit(main())
