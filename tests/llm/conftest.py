import sys
from pathlib import Path

# The plain versions here, and the helpers that all tests share.
sys.path[:0] = [str(Path(__file__).parent), str(Path(__file__).parents[1])]
