from reeltrace.cli import main

main()
