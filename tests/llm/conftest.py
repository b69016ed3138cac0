import os
import sys

# Python workers import the operators by name.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [os.getcwd(), os.environ.get("PYTHONPATH")]))
sys.path.insert(0, os.getcwd())
