"""Entry point of `python -m voxmart.llm`."""

from voxmart.llm.cli import main

if __name__ == "__main__":
    main()
