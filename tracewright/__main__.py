from tracewright.cli import main

main()
