from tallyard.cli import main
from tallyard.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
