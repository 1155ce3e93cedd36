from placelink.cli import main

main()
